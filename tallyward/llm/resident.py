"""Broadcast objects cached in each Python worker across tasks."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class SelfContainedBroadcast(Generic[Value]):
    """A broadcast of a bounded-size object. Unlike a plain broadcast, it also serializes the class definitions."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]

    def release(self) -> None:
        self._broadcast.unpersist()
