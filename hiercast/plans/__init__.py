"""Ready-made jobs over a folder of retail tables.

Each public function takes a session and the folder holding the tables
(``<table>.parquet``) and returns a lazy DataFrame.
"""
