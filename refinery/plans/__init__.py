"""The jobs. Each public function takes a SparkSession and the folder of raw tables and returns
the DataFrame the job produces (writing staged or published tables on the way where it must)."""
