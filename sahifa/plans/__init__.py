"""Complete jobs over a folder of landed tables.

Each public function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the result DataFrame without collecting it.
"""
