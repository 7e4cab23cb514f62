"""Runnable jobs. Each takes a SparkSession and the folder holding the delivered tables
(mock_sales, sale_files, csv_drops as Parquet) and returns its result as a DataFrame;
jobs that publish tables write them to the layered warehouse first."""
