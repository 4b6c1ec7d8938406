"""Test data for small tables that cover the edge cases their schemas allow.

All names, addresses, request bodies and corrupt files here are synthetic.
"""

import json
import random
from datetime import datetime
from pathlib import Path
from oddsmith.sources.tables import SCHEMAS
from tests.pictures import encode_png, noise
from tests.support import write_table

# Timestamps lie on a 12-hour grid, so many fall exactly on a window boundary. The grid includes
# 2025-03-09 02:30, which does not exist in the test session's time zone (DST gap).
BASE_TIMESTAMP = datetime(2025, 2, 1, 2, 30)
HOT_KEY = 1
BLOCK_TYPES = (
    "sql writeback plotly table kpi tableau email slack api sftp storage".split()
)
BLOCK_TYPES += [
    "conditional",
    "loop",
    "parameter",
    "code",
    "ai",
    "text",
    "SQL",
    "slack ",
]
DB_TYPES = [
    "bigquery",
    "snowflake",
    "redshift",
    "BigQuery",
    "",
    " pg ",
    'a,"b"\r\nc\\',
    "NA",
]
SETTINGS = [
    '{"integration_id": "hub-main"}',
    '{"integration_id": "hub-m\\u0061in"}',
    '{"integration_id": "hub-main", "integration_id": "hub-old"}',
    '{"integration_id": "hub-old", "integration_id": null}',
    '{"integration_id": ""}',
    '{"integration_id": 17}',
    '{"integration_id": true}',
    '{"options": {"integration_id": "hub-old"}}',
    '{"integration_id": "hub-old"} trailing',
    "{'integration_id': 'hub-old'}",
    '[{"integration_id": "hub-old"}]',
    '{"integration_id": "hub-',
]
BAD_BODIES = [
    None,
    "",
    "{}",
    " { } ",
    "null",
    "17",
    "[]",
    '{"month": 3',
    "{'month': 3}",
    "{} {}",
]
PHOTOS = {
    f"{split}/{label}/{index}.png": noise(
        3 + 5 * index, 40 - 6 * index, (1, 3, 4)[index % 3], index
    )
    for split in ("train", "validation", "test")
    for index, label in enumerate(
        ["boot", "Zip", "tank top", "écharpe", "boot", "boot"]
    )
}
CORRUPT_PHOTOS = {
    "train/boot/cut.png": encode_png(noise(9, 9))[:-20],
    "train/boot/empty.PNG": b"",
    "test/apron/words.png": b"not a picture",
}
