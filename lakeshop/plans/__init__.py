"""Jobs: the daily run, warehouse storage and loads, and the job catalogue."""
