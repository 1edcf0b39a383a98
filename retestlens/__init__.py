"""Retest analytics for manufacturing inspection logs, on Spark.

From a log of test attempts the library learns each product model's usual
route through the inspection stations, splits every unit's history into retest
sessions and retry groups, classifies each as a reproduced defect, a false
alarm or a clean pass, and reports per defect item how often a retest
reproduces the failure and what it costs.
"""

from retestlens.plans.pipeline import Analysis

__all__ = ["Analysis"]
