"""The citizen service-request pipeline (Bronze -> Silver -> Gold -> dashboard), built from the
generic operators. ``service_requests`` holds the table layout and defaults; the other modules
hold the jobs, each a function of (spark, base_dir) that reads the input tables in
``base_dir`` and returns a DataFrame."""
