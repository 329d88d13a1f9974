"""Deployment settings, such as secret keys and database credentials.

For example, ``secret.signing`` is read from the Spark property ``spark.orderloom.secret.signing``,
falling back to the environment variable ``ORDERLOOM_SECRET_SIGNING``. Spark redacts properties with
``secret`` or ``password`` in their names from its logs.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from orderloom.errors import InvalidArgument


def get_optional_setting(spark: SparkSession, name: str) -> str | None:
    """Return the value of a setting, or None if it is unset or empty."""
    return (
        spark.conf.get(_spark_conf_key(name), None)
        or os.environ.get(_env_var_name(name))
        or None
    )


def get_required_setting(spark: SparkSession, name: str) -> str:
    """Return the value of a setting, raising ``InvalidArgument`` if it is unset or empty."""
    value = get_optional_setting(spark, name)
    if value is None:
        raise InvalidArgument(f"set {_spark_conf_key(name)} or {_env_var_name(name)}")
    return value


def _spark_conf_key(name: str) -> str:
    return f"spark.orderloom.{name}"


def _env_var_name(name: str) -> str:
    return f"ORDERLOOM_{name.upper().replace('.', '_')}"
