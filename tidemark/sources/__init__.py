"""Sources and sinks: landed tables, text and delimited files, Kafka topics,
JDBC dimension tables and document exports."""

from tidemark.sources.documents import read_documents
from tidemark.sources.files import read_lines, write_delimited, write_text
from tidemark.sources.jdbc import read_dimension
from tidemark.sources.kafka import check_topics, read_topic, write_topic
from tidemark.sources.tables import read_table, stream_table, table_path

__all__ = [
    "check_topics", "read_dimension", "read_documents", "read_lines", "read_table", "read_topic",
    "stream_table", "table_path", "write_delimited", "write_text", "write_topic",
]
