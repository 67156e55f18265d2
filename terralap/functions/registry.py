"""Registers the ``st_*`` functions in a Spark session."""

from __future__ import annotations

from threading import Lock
from weakref import WeakSet

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from terralap.functions import build

_LOCK = Lock()
_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()
_REGISTERED_CONF_KEY = "spark.terralap.functions.registered"


def register(spark: SparkSession) -> SparkSession:
    """Ship the function JAR to the executors and register its functions, once per session.

    A session cloned for a streaming micro-batch inherits both the functions and the config flag
    that marks them as registered.
    """
    with _LOCK:
        if (
            spark not in _REGISTERED_SESSIONS
            and spark.conf.get(_REGISTERED_CONF_KEY, None) is None
        ):
            jar = build.JAR if build.JAR.exists() else build.build_jar()
            spark.sql(f'ADD JAR "{jar}"')
            instantiate_jar_class(spark, "SpatialFunctions").register(
                spark._jsparkSession
            )
            spark.conf.set(_REGISTERED_CONF_KEY, "true")
        _REGISTERED_SESSIONS.add(spark)
    return spark


def instantiate_jar_class(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate a class from the JAR added by ``register``."""
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    return loader.loadClass(f"terralap.{class_name}").newInstance()
