"""End-to-end jobs.  Each public function takes ``(spark, tables_dir)``, reads
the tables it needs from that folder and returns a DataFrame."""
