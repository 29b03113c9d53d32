"""Jobs over the topic archives. Each public function takes (spark, tables_dir) and returns a DataFrame."""
