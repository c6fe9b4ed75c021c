"""Keep a long-running job's resident memory (RSS) close to its actual usage, since container limits apply to RSS."""

from __future__ import annotations

from pyspark.sql import SparkSession

_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_TRIM = "systemTrimNativeHeap"


def trim_native_heap(spark: SparkSession) -> bool:
    """Release the session JVM's freed native memory to the OS, and return whether the JVM supports doing so.

    Planning hundreds of queries triggers heavy JIT compilation, and the C allocator retains the compiler's working
    memory afterwards. The JVM option ``-XX:TrimNativeHeapInterval`` has the same effect, but must be set at startup.
    """
    jvm = spark._jvm
    mbean_name = spark._jvm.javax.management.ObjectName(_COMMANDS)
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()

    def call_server(method_name: str, *args):
        # The server's implementation class isn't exported, so look up methods on its public interface.
        java_args = jvm.java.util.ArrayList([mbean_name, *args]).toArray()
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        return next(
            method for method in methods if method.getName() == method_name
        ).invoke(server, java_args)

    operations = (
        call_server("getMBeanInfo").getOperations()
        if call_server("isRegistered")
        else ()
    )
    if can_trim := any(operation.getName() == _TRIM for operation in operations):
        call_server("invoke", _TRIM, None, None)
    return can_trim
