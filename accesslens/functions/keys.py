"""Node keys: one text key per table on a database server."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.schemas import NODE_KEY_DELIMITER


def node_key(host, port, db_name, tab_name, delimiter: str = NODE_KEY_DELIMITER) -> Column:
    """``host:::port:::db:::table`` with the port as decimal text.

    No escaping, trimming or case folding, so two different (db, table) pairs
    can give the same key when a name holds the delimiter. ``concat`` (not
    ``concat_ws``) makes the key NULL when any part is NULL.
    """
    sep = F.lit(delimiter)
    return F.concat(
        F.col(host) if isinstance(host, str) else host,
        sep,
        (F.col(port) if isinstance(port, str) else port).cast("string"),
        sep,
        F.col(db_name) if isinstance(db_name, str) else db_name,
        sep,
        F.col(tab_name) if isinstance(tab_name, str) else tab_name,
    )
