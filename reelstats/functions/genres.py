"""Genre lists are written as pipe-separated text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_list(raw_genres: Column) -> Column:
    """Split at every '|', in written order, keeping every piece as written.

    Empty pieces and repeats stay (``'Comedy|'`` gives ``['Comedy', '']`` and
    ``''`` gives ``['']``); a null text gives a null list.
    """
    return F.split(raw_genres, r"\|", -1)
