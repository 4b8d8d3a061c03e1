"""Readers for landed posts, command records and the statistics store."""

from tagtally.sources.commands import command_envelope, read_command_log, read_command_topic
from tagtally.sources.posts import post_envelope, read_posts
from tagtally.sources.store import read_stat_table

__all__ = [
    "command_envelope",
    "post_envelope",
    "read_command_log",
    "read_command_topic",
    "read_posts",
    "read_stat_table",
]
