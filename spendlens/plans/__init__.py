"""Reports, their text renderings and runnable jobs over a folder of tables."""
