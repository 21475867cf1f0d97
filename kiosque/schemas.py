"""Schemas for raw and curated articles, and for search requests."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


TEXT_FIELDS = ("title", "description", "content")
KEYWORD_FIELDS = ("source_name", "author", "url", "url_to_image")

# Partition columns of the landing zone.
FOLDER_COLUMNS = ("landing_day", "landing_hour")

# One JSON line in a landing file.
RAW_ARTICLE = StructType(
    [
        StructField("source", StructType(_string_fields("id", "name"))),
        *_string_fields(
            "author",
            "title",
            "description",
            "url",
            "urlToImage",
            "publishedAt",
            "content",
        ),
    ]
)

# Maps each raw JSON key to its column name.
_RENAMED_KEYS = {"urlToImage": "url_to_image", "publishedAt": "published_at"}
RECORD_COLUMNS = {key: _RENAMED_KEYS.get(key, key) for key in RAW_ARTICLE.fieldNames()}

# One article in the search collection.
ARTICLE = StructType(
    [
        *_string_fields("article_id", *TEXT_FIELDS, *KEYWORD_FIELDS),
        StructField("published_at", TimestampNTZType()),
    ]
)

# A search query with the search page's filter, sort and pagination options.
SEARCH_REQUEST = StructType(
    [
        *_fields(LongType(), "request_id"),
        *_string_fields("query_text"),
        *_fields(ArrayType(StringType()), "sources"),
        *_fields(TimestampNTZType(), "date_min", "date_max"),
        *_string_fields("sort_by"),
        *_fields(IntegerType(), "page_from", "page_size"),
    ]
)

# A more-like-this request for articles similar to the given examples.
SIMILAR_REQUEST = StructType(
    [
        *_fields(LongType(), "request_id"),
        *_string_fields("like_text", "unlike_text"),
        *_fields(
            ArrayType(StringType()),
            "like_ids",
            "unlike_ids",
            "exclude_ids",
            "skip_words",
        ),
        *_fields(IntegerType(), "min_term_freq", "max_query_terms", "min_doc_freq"),
        *_fields(IntegerType(), "min_word_length", "max_word_length"),
    ]
)
