"""The recipe jobs run continuously over a landing feed."""
