"""End-to-end jobs over a folder of tables.

Each public function takes a SparkSession and the folder holding the tables
(``drive_days.parquet``, ``drive_models.parquet``,
``smart_attributes.parquet``) and returns a DataFrame; parameters have the
defaults of the analysis pipeline.
"""
