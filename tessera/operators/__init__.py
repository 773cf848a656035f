"""``DataFrame -> DataFrame`` operators, grouped by kind."""

from tessera.operators import aggregates, checks, cleaning, extend, joins, layout, ranking, shaping

__all__ = ["aggregates", "checks", "cleaning", "extend", "joins", "layout", "ranking", "shaping"]
