"""Small synthetic test tables covering edge cases that break naive implementations."""

import json
import random

from tests.support import add_rows, card, timestamp_at_hour, line, make_quote, update

PRICE_TEXTS = [
    *[
        "0.10",
        " 0.25 ",
        "2",
        "1.5e0",
        "0.00",
        "-3",
        "+4.5",
        ".5",
        "7.",
        "1.005",
        "120.50",
    ],
    *[
        None,
        "",
        "n/a",
        "1,50",
        "NaN",
        "Infinity",
        "1e999",
        "1.5f",
        "0x10",
        "1_000",
        "٣",
    ],
]
STATS = [
    "0",
    "3",
    "007",
    "*",
    "1+*",
    "-1",
    "+2",
    " 3",
    "4\n",
    "1.5",
    "٣",
    "2147483648",
    "",
    None,
]
COLOR_LISTS = [
    None,
    [],
    ["W"],
    ["G", None],
    [None],
    ["r", "C"],
    ["U", "U", "B"],
    ["W "],
]
KEYWORDS = [
    "Elf",
    "elf",
    "Elf ",
    "a.b",
    "`x`",
    "First strike",
    "Éclat",
    "￮",
    "😀",
    "",
    "a:b",
    None,
]
TYPE_LINES = [
    *[
        "Creature — Elf Scout",
        "Creature — elf Shape-Thief",
        "Creature Creature",
        "7 Creatures?",
    ],
    *[
        "Creature — Café Elf",
        "Fabled Creature — Golem",
        "Token creature",
        "CREATURE",
        "Land",
        None,
    ],
]
RULES_TEXTS = [
    None,
    "",
    "1 + 2",
    "Draw, DRAW, draw.",
    "Kelvin İt",
    "Go.\n" * 60,
    "😀" * 100,
]
STATUSES = ["legal", "not_legal", "banned", "restricted", "Legal", "legal ", None]

# Deliberately malformed or unusual dump lines.
EDGE_CASE_LINES = [
    *[
        None,
        "",
        "  \t",
        "[",
        " ] ",
        "],",
        "[]",
        "42",
        '"text"',
        "null",
        "<html>timeout</html>",
        "{}",
    ],
    '{"id":900,"rarity":"rare","prices":{"eur":"1.00"}',
    '{"id":901,"rarity":"rare"},,',
    '{"id":902,"rarity":"rare"} trailing',
    '{"id":903,"rarity":"rare"},{"id":904,"rarity":"rare"}',
    '{"id":905,"rarity":"rare"}][{"id":906,"rarity":"rare"}',
    '{"id":907,"rarity":"rare"},"seal":0}',
    '[{"id":908,"rarity":"rare"}]',
    "{'id':909,'rarity':'rare'}",
    '{"id":917,"rarity":"rare"}\n{"id":918,"rarity":"rare"}',
    '{"id":910,"digital":nope,"rarity":"rare"}',
    '\t{ "id" : 911 ,\r\n "rarity":"rare", "name":"\\u00c9\\n\\"x\\"", "cmc":"3.5" } , ',
    '{"id":"912","rarity":"rare","digital":"false","edhrec_rank":1.5,"keywords":"x","cmc":"many"}',
    '{"id":9223372036854775808,"rarity":"rare","prices":"none","legalities":[],"card_faces":7}',
    '{"id":913.0,"rarity":"rare","keywords":[null,"a"],"card_faces":[null,{"name":"x"},1]}',
    '{"id":914,"rarity":null,"power":3,"Name":"other","line_id":5,"file_id":6,"record":"r"}',
    '{"id":-915,"rarity":"rare","prices":{"eur":null,"EUR":"2","a.b":"3","never":null}}',
    '{"id":916,"rarity":"rare",'
    '"deep":{"a":[[{"b":{"c":[true,null,{"d`":{"e":1e2}}]}}],[]],"z":{}}}',
]


def _generate_cards(rng):
    def choose(values):
        return rng.choice(values)

    return [
        card(
            2**33 + 7 * i,
            name=choose(["Twin", "Twin", "twin", "Twin ", None, f"Solo {i}"]),
            released_at=choose(
                ["2019-05-05", "2020-02-29", "2021-02-29", "2022-01-01", "2023", None]
            ),
            set_code=choose(["one", "one", "two", "ONE", None]),
            digital=choose([False] * 10 + [True, None]),
            cmc=choose([0.0, -0.0, 1.0, 2.5, 6.0, None, float("nan")]),
            type_line=choose(TYPE_LINES),
            oracle_text=choose(RULES_TEXTS),
            power=choose(STATS),
            toughness=choose(STATS),
            colors=choose(COLOR_LISTS),
            color_identity=choose(COLOR_LISTS),
            produced_mana=choose(COLOR_LISTS),
            keywords=choose(
                [None, *[rng.choices(KEYWORDS, k=size) for size in (0, 1, 2, 5)]]
            ),
            card_faces=choose([None] * 12 + [[], [{"name": "Front"}]]),
            legalities=choose(
                [None, *[{"casual": choose(STATUSES), "ranked": choose(STATUSES)}] * 5]
            ),
            rarity=choose(["common", "common", "common", "rare", "Rare", "mythic"]),
            edhrec_rank=choose([None, 1, 50, 2**40]),
            prices=choose(
                [
                    None,
                    {},
                    *[{"eur": choose(PRICE_TEXTS), "usd": choose(PRICE_TEXTS)}] * 10,
                ]
            ),
        )
        for i in range(240)
    ]


def _to_json(record):
    return json.dumps({name: value for name, value in record.items() if value == value})


def tables():
    """Return the rows of all tables, skewed so one card has a third of the updates, quotes and dump lines."""
    rng = random.Random(7)
    catalog = _generate_cards(rng)
    card_ids = (
        [row["id"] for row in catalog[:40]] + [1, 2, 3, 4] + [catalog[0]["id"]] * 22
    )

    updates = [
        update(
            i,
            rng.choice(card_ids),
            rng.randrange(0, 200, 20),
            deleted=rng.random() < 0.15,
            **row,
        )
        for i, row in enumerate(_generate_cards(rng))
    ]
    quotes = [
        make_quote(
            i,
            rng.choice(card_ids),
            rng.randrange(0, 240, 10),
            rng.choice(PRICE_TEXTS),
            delay=rng.choice([0, 1, 24, 25, 200]),
            tix=rng.choice([None, "", "0.03"]),
        )
        for i in range(600)
    ]
    quotes.append(make_quote(600, 1, 5, None) | {"prices": None})
    records = [
        _to_json(row | {"id": rng.choice(card_ids)}) for row in _generate_cards(rng)
    ]
    line_texts = [
        *EDGE_CASE_LINES,
        *records[:100],
        *[f"{record}," for record in records[80:]],
    ]
    edge_case_objects = EDGE_CASE_LINES[-6:]
    file_bodies = [
        *[
            None,
            "",
            " ",
            "[]",
            "<html>timeout</html>",
            records[0],
            f"[{records[1]}] trailing",
        ],
        f"[{records[2]},{records[3][:40]}",
        f"[{records[4]}],[{records[5]}]",
        json.dumps([records[7], "{}", json.loads(records[8])]),
        f"[{','.join(records[:90])}]",
        " [\n" + ",\n".join(records[60:]) + "\n]\n",
        json.dumps([json.loads(record) for record in records[:30]], indent=2),
        f'[1,null,"{{2}}{{G}}",[{records[6]}],{{}},{",".join(edge_case_objects)}]',
    ]
    return {
        "cards": catalog,
        "card_sets": [
            {"set_code": "one", "set_name": "First", "set_type": "base"},
            {"set_code": "two", "set_name": "Second", "set_type": "gift"},
            {"set_code": "unused", "set_name": "Third", "set_type": "boxed"},
        ],
        "card_updates": rng.sample(
            updates + updates[:30] + [updates[0]] * 20, len(updates) + 50
        ),
        "price_quotes": rng.sample(
            quotes + quotes[:60] + [quotes[0]] * 40, len(quotes) + 100
        ),
        "dump_lines": [
            line(i, text, f"file-{i % 3}.json", hours=(7 * i) % 3)
            for i, text in enumerate(line_texts, 1)
        ],
        "dump_files": [
            {
                "file_id": i,
                "file_name": f"export-{i % 4}.json",
                "fetched_at": timestamp_at_hour(i),
                "body": body,
            }
            for i, body in enumerate(file_bodies)
        ],
    }


def write(folder):
    """Write each table as two files, and return the folder's path."""
    for name, rows in tables().items():
        add_rows(folder, **{name: rows[::2]})
        add_rows(folder, **{name: rows[1::2]})
    return str(folder)
