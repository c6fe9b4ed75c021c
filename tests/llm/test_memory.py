"""Tests for releasing freed memory to the operating system."""

from __future__ import annotations

import pytest

from strongroom.llm import memory


def test_trim_runs_supported_jvm_command(spark, monkeypatch):
    def get_gc_count():
        collectors = (
            spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        )
        methods = spark._jvm.java.lang.Class.forName(
            "java.lang.management.GarbageCollectorMXBean"
        ).getMethods()
        count_method = next(
            method for method in methods if method.getName() == "getCollectionCount"
        )
        return sum(count_method.invoke(collector, None) for collector in collectors)

    # Use gcRun because every JVM supports it and, unlike a trim, its effect is observable.
    monkeypatch.setattr(memory, "_TRIM", "gcRun")
    initial_gc_count = get_gc_count()
    assert memory.trim_native_heap(spark)
    assert get_gc_count() > initial_gc_count


@pytest.mark.parametrize(
    "name, missing", [("_TRIM", "noSuchCommand"), ("_COMMANDS", "no.such:type=Bean")]
)
def test_trim_is_noop_on_unsupported_jvm(spark, monkeypatch, name, missing):
    monkeypatch.setattr(memory, name, missing)
    assert not memory.trim_native_heap(spark)
