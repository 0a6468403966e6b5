"""Expression helpers that speed up plan construction and generated code."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, greatest, lit


def isolate_codegen(expr: Column) -> Column:
    """Evaluate ``expr`` in its own generated method. Use for long expressions applied to every column of a return.

    Subexpression elimination evaluates a repeated expression once, in a separate method. Inlining about twenty such
    expressions instead produces a method too large for the JIT compiler, which roughly halves scan speed.
    """
    return greatest(expr, expr)


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call; ``lit`` would make one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
