"""Catalogs and fitted models as plain Python objects.

Their size depends on the catalogs, not on the number of patients. Spark ships them to the executors, where they
run matrix operations on one Arrow batch at a time.
"""

from prodrome.models.linear import LinearModel
from prodrome.models.trees import TreeModel

# Both model types expose ``diseases`` and ``predict``.
Model = LinearModel | TreeModel
