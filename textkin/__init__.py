"""Find and analyse near-duplicate text in large tables, folders and streams with Spark."""

import sys

from pyspark import cloudpickle
from textkin.operators.matching import near_duplicates
from textkin.operators.sets import as_documents
from textkin.settings import MatchSettings, WordSetSettings

__all__ = ["MatchSettings", "WordSetSettings", "as_documents", "near_duplicates"]

# Pickle the Arrow UDF helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
