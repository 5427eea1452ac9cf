"""Named queries over a folder of tables, the end-to-end jobs, and reference SQL."""
