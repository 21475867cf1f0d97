"""Builders for small test tables. All outlets, articles and malformed lines are synthetic."""

import datetime as dt
import hashlib
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

DAY = dt.date(2024, 3, 30)

_TEXT = pa.string()
_TEXTS = pa.list_(pa.string())
_ID = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us")
_PARTITION_FIELDS = {"landing_day": pa.date32(), "landing_hour": _INT}
_RAW_FIELDS = {
    "source": pa.struct({"id": _TEXT, "name": _TEXT}),
    **dict.fromkeys(
        [
            "author",
            "title",
            "description",
            "url",
            "url_to_image",
            "published_at",
            "content",
        ],
        _TEXT,
    ),
}
_FACT_TYPE = pa.struct(
    {"fact": _TEXT, "str_val": _TEXT, "span_start": _INT, "span_end": _INT}
)
_LIMITS = {
    "min_term_freq": 1,
    "max_query_terms": 12,
    "min_doc_freq": 5,
    "min_word_length": 0,
    "max_word_length": 0,
}

SCHEMAS = {
    "indexed_articles": {
        **dict.fromkeys(
            ["article_id", "title", "description", "content", "source_name"], _TEXT
        ),
        **dict.fromkeys(["author", "url", "url_to_image"], _TEXT),
        "published_at": _TIME,
    },
    "landed_articles": {"record_id": _ID, **_PARTITION_FIELDS, **_RAW_FIELDS},
    "landed_lines": {"line_id": _ID, **_PARTITION_FIELDS, "raw_line": _TEXT},
    "feed_articles": {
        "item_id": _ID,
        "seen_at": _TIME,
        "lang": _TEXT,
        "country": _TEXT,
        "category": _TEXT,
        **_RAW_FIELDS,
    },
    "entity_docs": {
        "doc_id": _ID,
        "published_at": _TIME,
        "body": _TEXT,
        "facts": pa.list_(_FACT_TYPE),
    },
    "crawl_triggers": {"trigger_id": _ID, "fired_at": _TEXT},
    "source_directory": {"source_name": _TEXT, "site_domain": _TEXT},
    "gazetteer": {"phrase": _TEXT, "fact": _TEXT},
    "stop_words": {"word": _TEXT},
    "search_requests": {
        **{
            "request_id": _ID,
            "query_text": _TEXT,
            "sources": _TEXTS,
            "date_min": _TIME,
            "date_max": _TIME,
        },
        **{"sort_by": _TEXT, "page_from": _INT, "page_size": _INT},
    },
    "similar_requests": {
        **{"request_id": _ID, "like_text": _TEXT, "unlike_text": _TEXT},
        **dict.fromkeys(
            ["like_ids", "unlike_ids", "exclude_ids", "skip_words"], _TEXTS
        ),
        **dict.fromkeys(_LIMITS, _INT),
    },
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT},
    "benchmark": {"item_id": _ID, "text": _TEXT},
}

_WORDS = (
    "de de de la la l'école L’ÉCOLE écoles machine machines machne robot vaccin hôpital Vorzanes données doses "
    "tribunal tribunaux projet loi prix blé cœur e\u0301te\u0301 новости 新闻 𝐀𝐁𝐂𝐃s ｗｅｂ 2024 a_b x <b> 🔴 None"
).split() + [f"mot{i}" for i in range(60)]
_SEPARATORS = [
    " ",
    " ",
    " ",
    ", ",
    "-",
    "\u00a0",
    "\r\n",
    " | ",
    ' "',
    "\\",
    "\t",
    "\u2028",
]
_OUTLETS = [
    "Le Phare",
    "Le Phare",
    "Le Phare",
    "le phare",
    "Le Phare ",
    "Écho",
    "",
    "None",
    None,
]
_OUTLETS += [f"Journal {i}" for i in range(9)]
_URLS = [
    "https://www.phare.example/{}",
    "https://www.phare.example/{}",
    "http://web.example?page={}",
    "https://phare.example:8080/{}",
    "HTTPS://WWW.PHARE.EXAMPLE/{}",
    "https://quorlaine.example#{}",
    "phare.example/go?to=http://echo.example/{}",
    "http://www./{}",
    "http://[lien cassé",
    "phare.example",
    "",
]
_VALID_TIMESTAMP_STRINGS = [
    "2024-03-25T23:59:59Z",
    "2024-03-26T00:00:00Z",
    "2024-03-30T00:00:00Z",
    "2024-03-30T07:00:00Z",
    "2024-03-30T08:00:00Z",
    "2024-03-31T00:00:00Z",
    "2024-03-31T02:30:00Z",
    "2024-04-06T00:00:00Z",
    "1969-12-31T23:59:59Z",
]
INVALID_TIMESTAMP_STRINGS = [
    "",
    "hier soir",
    "2024-02-30T10:00:00Z",
    "2024-03-30T24:00:00Z",
    "2024-03-30T23:59:60Z",
    "2024-03-30 10:00:00Z",
    "2024-03-30T10:00:00",
    "2024-03-30T10:00:00.5Z",
    "2024-03-30T10:00:00+00:00",
    "2024-3-30T10:00:00Z",
    " 2024-03-30T10:00:00Z",
    "2024-03-30T10:00:00Z\n",
]
_DATETIMES = [
    None,
    dt.datetime(2023, 12, 31, 23, 59, 59, 999999),
    dt.datetime(2024, 2, 26),
    dt.datetime(2024, 3, 3, 23, 59, 59),
    dt.datetime(2024, 3, 4),
    dt.datetime(2024, 3, 31, 2, 30),
]
_MALFORMED_LINES = [
    "",
    "   ",
    "null",
    "12",
    "{}",
    '[{"title": "dans une liste"}]',
    '{"title": "coupé',
    '{"title": "un"} {"title": "deux"}',
    '{"title": "un"}, {"title": "deux"}',
    '{"title": "suivi"}] de texte',
    "{'title': 'apostrophes'}",
    ' {"title": "entouré"}\r',
    '{"title": 7, "author": ["A", {"z": 1, "a": true}], "source": {"id": 3, "plus": 1}}',
    '{"Title": "casse", "zone": null, "body": 1, "zone": 2}',
    '{"source": "Le Phare", "title": "source en texte"}',
    '{"source": "{\\"name\\": \\"Le Phare\\"}"}',
    '{"source": [{"name": "Le Phare"}], "title": "source en liste"}',
    '{"title": "date en nombre", "publishedAt": 1711756800}',
]


def article_id(title, outlet):
    return hashlib.md5(f"{title}|{outlet}".encode()).hexdigest()


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema, filling missing fields with null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), _get_spark_schema(table_name)
    )


def _get_spark_schema(table_name):
    return from_arrow_schema(pa.schema(SCHEMAS[table_name]), prefer_timestamp_ntz=True)


def write_warehouse(warehouse_dir, tables):
    for table_name, rows in tables.items():
        add_parquet_file(warehouse_dir, table_name, rows)
    return str(warehouse_dir)


def add_parquet_file(warehouse_dir, table_name, rows):
    """Append rows to a warehouse table as a new Parquet part file."""
    table_dir = warehouse_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def record(record_id, title, outlet="Le Phare", day=DAY, hour=0, **overrides):
    """Build a ``landed_articles`` row."""
    metadata = {"record_id": record_id, "landing_day": day, "landing_hour": hour}
    return {
        **metadata,
        "source": {"name": outlet},
        "title": title,
        "published_at": f"{day}T10:00:00Z",
        **overrides,
    }


def make_feed_item(
    item_id,
    published_at,
    outlet="Le Phare",
    url="https://www.phare.example/a",
    **overrides,
):
    """Build a ``feed_articles`` row."""
    base_fields = {
        "item_id": item_id,
        "lang": "fr",
        "country": "fr",
        "category": "general",
        "title": f"titre {item_id}",
    }
    return {
        **base_fields,
        "source": {"name": outlet},
        "url": url,
        "published_at": published_at,
        **overrides,
    }


def make_edge_case_tables(seed=0):
    """Generate rows for every table by sampling edge-case values. About a third of the articles share the same text."""
    rng = random.Random(seed)

    def make_text(max_words=12):
        if rng.random() < 0.15:
            return rng.choice([None, "", " ", "?!"])
        return "".join(
            rng.choice(_WORDS) + rng.choice(_SEPARATORS)
            for _ in range(rng.randint(1, max_words))
        )

    def make_text_fields():
        if rng.random() < 1 / 3:
            return {
                "title": "projet de loi",
                "description": " la machine de la de la ",
                "content": "robot",
            }
        description = make_text()
        return {
            "title": make_text(4),
            "description": description,
            "content": rng.choice([make_text(20), f"{description} "]),
        }

    def make_raw_fields():
        outlet = {
            "id": rng.choice([None, "brumecho", "autre"]),
            "name": rng.choice(_OUTLETS),
        }
        return {
            "source": rng.choice([None, *[outlet] * 9]),
            "author": rng.choice([None, "", "A. Plume"]),
            "url": rng.choice(
                [None, *(url.format(rng.randrange(40)) for url in _URLS)]
            ),
            "url_to_image": rng.choice([None, "https://img.example/1.jpg"]),
            "published_at": rng.choice(
                [None, *_VALID_TIMESTAMP_STRINGS * 6, *INVALID_TIMESTAMP_STRINGS]
            ),
            **make_text_fields(),
        }

    def make_partition_fields():
        day = DAY + dt.timedelta(rng.choice([-4, 0, 0, 1]))
        return {"landing_day": day, "landing_hour": rng.choice([0, 0, 0, 7])}

    def make_json_line():
        fields = make_raw_fields()
        fields["urlToImage"], fields["publishedAt"] = fields.pop(
            "url_to_image"
        ), fields.pop("published_at")
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5)

    def make_indexed_article():
        fields = {
            **make_raw_fields(),
            "source_name": rng.choice(_OUTLETS),
            "published_at": rng.choice(_DATETIMES),
        }
        return {
            **fields,
            "article_id": article_id(fields["title"], fields["source_name"]),
        }

    def make_random_feed_item(item_id):
        return {
            "item_id": item_id,
            "seen_at": dt.datetime(2024, 4, rng.randint(1, 4)),
            "lang": rng.choice(["fr"] * 8 + ["FR", "de", None]),
            "country": rng.choice(["fr"] * 4 + ["be", None]),
            "category": rng.choice([None, "business", "health", "technology", "météo"]),
            **make_raw_fields(),
        }

    def make_entity_mentions():
        entity_names = [
            None,
            "",
            "Vorzanes",
            "vorzanes",
            "Projet de loi",
            "𝐀",
            "ｗ",
            *(f"Nom{n}" for n in range(50)),
        ]
        entity_types = [None, "PER", "ORG", "ORG", "LOC"]
        if rng.random() < 1 / 3:
            return [{"fact": "ORG", "str_val": "Vorzanes"}] * 2 + [
                {"fact": "LOC", "str_val": "Machine"},
                None,
            ]
        mentions = [
            {"fact": rng.choice(entity_types), "str_val": rng.choice(entity_names)}
            for _ in range(rng.randrange(4))
        ]
        return rng.choice([None, *[mentions] * 6])

    articles = list(
        {
            row["article_id"]: row
            for row in (make_indexed_article() for _ in range(160))
        }.values()
    )
    feed_items = [make_random_feed_item(item_id) for item_id in range(150)]
    missing_partition_timestamps = [
        "2024-03-27T09:00:00Z",
        "2024-03-28T09:00:00Z",
        "2024-03-28T23:59:59Z",
    ]
    feed_items += [
        {**row, "item_id": 150 + n, "published_at": missing_partition_timestamps[n % 3]}
        for n, row in enumerate(feed_items[:60])
    ]
    queries = [
        None,
        "",
        "",
        " ",
        "?!",
        "de la",
        "de la de",
        "machine",
        "MACHINE robot machine",
        "projet de loi",
    ]
    queries += [
        "machinne",
        "tribunnall écolle",
        "l’école",
        "Le Phare",
        "dose donnée",
        "coeur",
        "𝐀𝐁𝐂𝐃",
        "introuvable",
    ]
    source_filter = ["Le Phare", "Le Phare", "Journal 8", "Disparu", None]
    article_ids = [row["article_id"] for row in articles]
    similar_request_overrides = [
        {},
        {
            "like_ids": [
                article_ids[0],
                article_ids[0],
                None,
                "inconnu",
                article_ids[5],
            ],
            "exclude_ids": [None, *article_ids[6:20]],
        },
        {"like_text": "machine robot robot projet de loi", "skip_words": ["de", None]},
        {
            "like_ids": article_ids[1:4],
            "unlike_ids": article_ids[4:5],
            "unlike_text": "machine",
            "max_query_terms": 3,
        },
        {
            "like_ids": article_ids[6:9],
            "min_term_freq": 2,
            "min_doc_freq": 1,
            "min_word_length": 3,
            "max_word_length": 5,
        },
        {"like_ids": article_ids[9:10], "max_query_terms": 0},
    ]
    phrases = [
        "projet de loi",
        "Projet-de-Loi",
        "loi",
        "de la",
        "de la de",
        "la machine",
        "Vorzanes",
        "Nom1",
        "…",
    ]
    return {
        "indexed_articles": articles,
        "landed_articles": [
            {"record_id": i - 5, **make_partition_fields(), **make_raw_fields()}
            for i in range(150)
        ],
        "landed_lines": [
            {"line_id": i, **make_partition_fields(), "raw_line": raw_line}
            for i, raw_line in enumerate(
                [*(make_json_line() for _ in range(80)), *_MALFORMED_LINES * 2]
            )
        ],
        "feed_articles": feed_items + feed_items[:30] + feed_items[:1] * 40,
        "entity_docs": [
            {
                "doc_id": i,
                "published_at": rng.choice(_DATETIMES),
                "body": make_text(),
                "facts": make_entity_mentions(),
            }
            for i in range(120)
        ],
        "crawl_triggers": [
            {"trigger_id": i, "fired_at": fired_at}
            for i, fired_at in enumerate(
                [
                    "2024-03-30T23:00:00Z",
                    "2024-03-31T22:00:00Z",
                    *_VALID_TIMESTAMP_STRINGS,
                    "essai",
                ]
            )
        ]
        * 2,
        "source_directory": [
            {"source_name": name, "site_domain": domain}
            for name, domain in [
                ("Le Phare", "phare.example"),
                ("Ancien", "phare.example"),
                ("Écho", "eb.example"),
            ]
        ],
        "gazetteer": [
            *(
                {"phrase": phrase, "fact": rng.choice(["ORG", "LOC", "MISC"])}
                for phrase in phrases * 3
            ),
            *(
                {"phrase": phrase, "fact": "ORG"}
                for phrase in ["Vorzanes", "Vorzanes", "Machine"]
            ),
        ],
        "stop_words": [{"word": word} for word in ["de", "la", "l", "de"]],
        "search_requests": [
            {
                "request_id": i,
                "query_text": query,
                "sources": rng.choice([None, None, [], [None], source_filter]),
                "date_min": rng.choice([None, None, *_DATETIMES[:5]]),
                "date_max": rng.choice([None, None, *_DATETIMES[2:]]),
                "sort_by": rng.choice([None, "relevance", "published_at"]),
                "page_from": rng.choice([None, 0, 0, 3, 100_000]),
                "page_size": rng.choice([None, 0, 5, 5, 2000]),
            }
            for i, query in enumerate(queries * 2)
        ],
        "similar_requests": [
            {"request_id": i, **_LIMITS, **overrides}
            for i, overrides in enumerate(similar_request_overrides)
        ],
        "documents": [
            {
                "doc_id": i,
                "text": make_text(200),
                "lang": rng.choice(["fr", "FR", "en", None]),
            }
            for i in range(40)
        ],
        "benchmark": [{"item_id": i, "text": make_text(30)} for i in range(8)],
    }
