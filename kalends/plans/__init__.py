"""Jobs: each function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns the result as a DataFrame."""
