"""Storage backends that tasks use to access file trees: mounted folders, buckets, HDFS and SFTP servers."""

from filedrop.storage.base import CHUNK_BYTES, Entry, Storage, read_chunks
from filedrop.storage.tree import Tree, has_scheme, split_file_uri

__all__ = [
    "CHUNK_BYTES",
    "Entry",
    "Storage",
    "Tree",
    "has_scheme",
    "read_chunks",
    "split_file_uri",
]
