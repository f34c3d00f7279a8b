"""Jobs: each public function takes a SparkSession and the folder holding the
trip tables and returns a DataFrame (lazy; nothing is collected)."""
