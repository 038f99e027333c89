"""eventlens: batch and streaming analytics over the event feeds of an online shop.

Every operator is a function from DataFrame to DataFrame built on Spark SQL
expressions; whole jobs live in ``eventlens.plans`` and streaming runners in
``eventlens.streaming``.
"""

__all__ = ["session"]
