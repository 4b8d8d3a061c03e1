"""Named streaming results over a folder of landed tables.

Each function starts the continuous query over the folder's files with an
``availableNow`` trigger, in a fresh output and checkpoint folder under the
session's shared checkpoint folder, waits until everything that has landed is
processed, and returns the output as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally.plans.batch import COMMANDS_TABLE, POSTS_TABLE, STORE_TABLE, table_path
from tagtally.plans.queries import work_folder
from tagtally.sources.commands import read_command_log
from tagtally.sources.posts import read_posts
from tagtally.sources.store import read_stat_table


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source needs a folder or a glob; wrapping the last
    character in brackets turns a single landed file into a glob of one.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _streams(spark: SparkSession, folder: str):
    posts = read_posts(spark, exact_glob(table_path(folder, POSTS_TABLE)), stream=True)
    records = read_command_log(spark, exact_glob(table_path(folder, COMMANDS_TABLE)), stream=True)
    return posts, records


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
