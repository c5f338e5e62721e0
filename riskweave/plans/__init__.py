"""Runnable jobs and reports. Each public function takes ``(spark, base_dir)``,
where ``base_dir`` holds the stored tables, and returns a DataFrame."""
