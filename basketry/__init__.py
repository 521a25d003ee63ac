"""Market-basket analytics on Apache Spark: baskets from logs and till exports, exact frequent itemsets.

Jobs live in :mod:`basketry.plans` (batch), :mod:`basketry.streaming` (Structured
Streaming) and :mod:`basketry.plans.incremental`; the building blocks are in
:mod:`basketry.sources`, :mod:`basketry.functions` and :mod:`basketry.operators`.
"""
