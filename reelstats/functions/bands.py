"""Rater segments: age bands and the gender codes that count as male or female."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges (inclusive) of the first three age bands and the four band labels.
AGE_EDGES = (18, 35, 50)
AGE_BANDS = ("0-18", "18-35", "35-50", "50+")

# Gender codes that count, compared exactly (no case folding or trimming).
GENDERS = ("M", "F")


def age_band(age: Column | str, edges=AGE_EDGES, labels=AGE_BANDS) -> Column:
    """Band label for an age: ``age <= edges[i]`` gives ``labels[i]``, else the last label.

    Negative ages fall in the first band; a NULL age has no band.
    """
    age = F.col(age) if isinstance(age, str) else age
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(age <= edge, label)
    return expr.otherwise(labels[len(edges)])
