"""Schema-agnostic ``DataFrame -> DataFrame`` operators. They take column names as arguments,
trigger no Spark action, and compose with
``DataFrame.transform``."""
