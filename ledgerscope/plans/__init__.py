"""Named jobs. Each public function takes ``(spark, root)``, where ``root`` is the folder holding the exported
tables as ``<name>.parquet``, and returns a DataFrame; jobs that land tables write them below the session's
shared checkpoint folder and return what they wrote."""
