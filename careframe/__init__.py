"""Link, reconcile and report on healthcare records with PySpark.

``functions`` contains column expressions, ``operators`` contains generic DataFrame
transformations, and ``sources`` handles table I/O. The jobs built on them are in ``plans``
(batch), ``streaming`` and ``models``.
"""

__version__ = "0.1.0"
