"""Named queries over a folder of tables, and the runnable jobs."""
