"""Ready-to-run jobs. Each takes ``(spark, folder)``, reads the tables it needs
from the folder and returns its result as a DataFrame."""
