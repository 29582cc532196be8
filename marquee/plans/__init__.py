"""Named jobs over a folder of tables, workflows, and physical-planning helpers."""
