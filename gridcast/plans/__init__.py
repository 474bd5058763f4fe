"""End-to-end jobs. Each public function takes ``(spark, base)``, where
``base`` is the folder of landed tables, plus keyword parameters, and returns
a DataFrame."""
