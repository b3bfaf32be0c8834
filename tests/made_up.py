"""Test data builders. All calls, names, contact details and malformed text are synthetic."""

import json
import random
import uuid
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callaudit.plans.run import Run
from callaudit.schemas import TABLES
from callaudit.sources.tables import Warehouse

NOW = datetime(2024, 2, 1, tzinfo=UTC)
EARLIER = datetime(2024, 1, 10, tzinfo=UTC)
BATCH = "11111111-2222-3333-4444-55555555555a"
BATCH_ID = BATCH.replace("-", "")
WAV = b"RIFF....WAVEfmt ......\x02\x00" + bytes(20)

_ids = count()


def as_arrow(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table].columns))
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(as_arrow(table, rows), TABLES[table].columns)


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(as_arrow(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def write_files(root, files):
    root.mkdir(exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def make_run(spark, folder, **tables):
    """Create a Run on a new warehouse seeded with the given rows."""
    return Run(
        Warehouse(
            spark, f"{folder}/warehouse", write_tables(f"{folder}/seed", **tables)
        ).create(),
        NOW,
    )


def account(account_id="A", name="acme", **parameters_by_stage):
    settings = [
        {
            "component_name": stage,
            "parameter_json": json.dumps(parameters),
            "is_enabled": True,
        }
        for stage, parameters in parameters_by_stage.items()
    ]
    return {
        "account_id": account_id,
        "account_name": name,
        "is_enabled": True,
        "settings": settings,
    }


def make_transcript_json(customer="I cannot sign in.", agent="Hello, how can I help?"):
    phrases = [
        {"channel": channel, "display": text}
        for channel, text in enumerate([customer, agent])
        if text is not None
    ]
    return json.dumps({"combinedRecognizedPhrases": phrases})


def landed(path, body=None, container="transcripts", **columns):
    return {
        "path": path,
        "container": container,
        "account_name": "acme",
        "modified_at": EARLIER,
        "body": body,
    } | columns


def recording(path, content=WAV, **columns):
    return landed(path, container="audio", content=content, **columns)


def script(script_id="s1", **columns):
    return {
        "script_id": script_id,
        "account_id": "A",
        "account_name": "acme",
        "batch_id": BATCH_ID,
        "audio_id": "7",
        "agent_text": "Hello, this is Ana.",
        "customer_text": "My pin is 1234.",
        "is_error": False,
        "details": None,
        "is_unauthenticated": False,
        "is_redacted": False,
        "is_audio_archived": False,
        "is_transcript_archived": False,
        "created_at": EARLIER,
        "period": "202401",
    } | columns


def call(script_id="s1", **columns):
    return {
        "script_id": script_id,
        "account_id": "A",
        "agent_text": "Hello.",
        "customer_text": "Thanks.",
        "is_agent_redacted": True,
        "is_customer_redacted": True,
        "is_unauthenticated": False,
        "is_evaluated": False,
        "created_at": EARLIER,
        "redacted_at": EARLIER,
        "period": "202401",
    } | columns


def make_scenario(scenario_id=1, tag="hello", **columns):
    return {
        "scenario_id": scenario_id,
        "account_id": "A",
        "tag": tag,
        "verification_type": "agent",
        "is_unauth_tag": False,
        "is_enabled": True,
    } | columns


def make_prompt(prompt_id=1, tags=("hello",), **columns):
    text = ", ".join(f'"{tag}": "Was it said?"' for tag in tags)
    return {
        "prompt_id": prompt_id,
        "account_id": "A",
        "verification_type": "agent",
        "prompt_text": text,
        "is_enabled": True,
    } | columns


def verdict(script_id="s1", tag="hello", status="Yes", **columns):
    return {
        "verdict_id": f"v{next(_ids):06d}",
        "account_id": "A",
        "script_id": script_id,
        "scenario_id": 1,
        "prompt_id": 1,
        "verification_type": "agent",
        "tag_id": 1,
        "tag": tag,
        "status": status,
        "summary": "",
        "is_enabled": True,
        "created_at": EARLIER,
        "updated_at": EARLIER,
        "period": "202401",
    } | columns


def response(response_id="r1", statuses=None, minute=0, **columns):
    results = {
        tag: {"result": json.dumps({"Status": status})}
        for tag, status in (statuses or {"hello": "Yes"}).items()
    }
    return {
        "response_id": response_id,
        "account_name": "acme",
        "script_id": "s1",
        "payload": json.dumps(results),
        "prompt_ids_json": '{"agent_prompts_id": 1, "customer_prompts_id": ""}',
        "received_at": EARLIER + timedelta(minutes=minute),
    } | columns


def make_small_rubric():
    """Build rubric tables for one account with agent tags 'hello' and 'goodbye' and customer tag 'thanks'."""
    return {
        "accounts": [account()],
        "evaluation_tags": [
            {"tag_id": tag_id, "tag": tag}
            for tag_id, tag in enumerate(["hello", "goodbye", "thanks"], 1)
        ],
        "scenarios": [
            make_scenario(1, "hello"),
            make_scenario(2, "goodbye"),
            make_scenario(3, "thanks", verification_type="customer"),
        ],
        "prompts": [
            make_prompt(1, ["hello", "goodbye"]),
            make_prompt(2, ["thanks"], verification_type="customer"),
        ],
        "pii_terms": [{"term": "Ana", "entity_type": "PERSON"}],
    }


class EdgeCaseTables:
    """Generate random tables from small pools of edge-case values, so ties, duplicates and nulls are common."""

    TAGS = [
        "full_name",
        "your_consent",
        "hello",
        "é_tag",
        "a",
        "ticket_number",
        "stray",
        "x, y",
    ]
    TERMS = [
        "Ana",
        "Ana Lee",
        "Lee",
        "Mm",
        "",
        "Élo",
        "PERSON",
        "St.",
        "7up",
        "o'Neil",
        "𐐀da",
        "<B",
        "Rio",
    ]
    WORDS = [
        *TERMS,
        "full name",
        "YOUR CONSENT",
        "hello",
        "é tag",
        "😀",
        "𐐨",
        "x",
        "12",
        "٣４",
        "jo7@example.com",
        "JO7@example.com",
        "al@example.org",
        "https://example.com/9",
        "192.0.2.7",
        "+1 (415) 555-0100",
        "415.555.0100",
        "212 555 0199",
        "2024-01-15",
        "<PERSON>",
        "<B>",
        "<",
        ">",
        "\x1e",
        "\x1e\x02",
        '"',
        "\\",
        "UNAUTHENTICATED",
        "NA",
    ]
    STATUSES = ["Yes", "yes ", "YES", "No", " no", "No", "N/A", "", "Yes."]
    DAMAGED = [
        None,
        "",
        "{",
        "{}",
        "[]",
        "null",
        '[{"a": 1}]',
        '{"a": 1} x',
        '{"a": 1}, {"b": 2}',
        '{"a": [1, x]}',
        '{"a": NaN}',
    ]

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.batches = [
            str(uuid.UUID(int=self.random.getrandbits(128))) for _ in range(4)
        ]

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, factory, min_size, max_size):
        return [factory() for _ in range(self.random.randint(min_size, max_size))]

    def table(self, row_factory, n_rows, alike=None):
        rows = [row_factory() for _ in range(n_rows)]
        if alike:
            rows = list(
                {tuple(row[column] for column in alike): row for row in rows}.values()
            )
        return rows + self.random.sample(rows, len(rows) // 8)

    def time(self):
        day = self.pick(
            datetime(2023, 11, 20, tzinfo=UTC),
            datetime(2023, 12, 1, tzinfo=UTC),
            datetime(2024, 1, 1, tzinfo=UTC),
        )
        return day + timedelta(
            hours=self.pick(0, 0, 1, 2, 24), microseconds=self.pick(0, 0, 0, 1, -1)
        )

    def flag(self):
        return self.pick(True, True, True, False, None)

    def text(self):
        return "".join(
            self.some(
                lambda: self.pick(*self.WORDS)
                + self.pick(" ", " ", "", ". ", "\xa0", "\r\n", "\r"),
                0,
                9,
            )
        )

    def tag(self):
        return self.pick(str, str, str.upper, " {} ".format)(self.pick(*self.TAGS))

    def side(self):
        return self.pick("agent", "agent", " Agent", "customer", "CUSTOMER", "both")

    def account_id(self):
        return self.pick("A", "A", "A", "B", "C", "S", "-1")

    def account_name(self):
        return self.pick("acme", "acme", "ACME", "b_c d", "nobody")

    def audio_id(self):
        return self.pick("1", "12", "512", "a_b", "é 3", "", "77", "78")

    def script_id(self):
        return f"acme_{self.pick(*self.batches).replace('-', '')}_{self.audio_id()}"

    def period(self):
        return self.pick("202310", "202311", "202312", "202312", "a/b %", "")

    def written(self, entries):
        """Format key-value pairs as handwritten JSON, allowing duplicate keys and a trailing comma."""
        return ", ".join(
            f"{json.dumps(key)}: {value}" for key, value in entries
        ) + self.pick("", "", "", ",")

    def prompt_text(self):
        pairs = self.some(
            lambda: (self.tag(), self.pick('"Say {so}."', "'It\\'s \"x\"'", "7")), 1, 3
        )
        return self.pick(
            *[self.written(pairs)] * 6,
            "{" + self.written(pairs) + "}",
            "prose",
            "{}",
            '"a": len("x")',
        )

    def payload(self):
        def make_value():
            return json.dumps(
                self.pick(*self.STATUSES, "\xa0ok\n", self.text(), "12", None, 12)
            )

        def make_result():
            keys = self.pick(
                ["Status", "Summary"],
                ["status", "Final Status"],
                ["Summary Status", "summary"],
                ["status", "statussummary"],
                [],
            )
            return "{" + self.written([(key, make_value()) for key in keys]) + "}"

        def make_entry():
            typical_entry = json.dumps({"result": make_result()})
            return self.pick(
                *[typical_entry] * 12,
                json.dumps(typical_entry),
                "null",
                "7",
                '{"result": {"Status": "Yes"}}',
                json.dumps({"result": self.pick(*self.DAMAGED, "{'Status': 'No'}")}),
            )

        return (
            "{"
            + self.written(self.some(lambda: (self.tag(), make_entry()), 1, 4))
            + "}"
        )

    def transcript(self):
        def make_phrase():
            text = self.pick(
                *[self.text()] * 8, "", None, "Windows, the license got expired."
            )
            return self.pick(
                *[{"channel": self.pick(0, 0, 1, 1, 2, None), "display": text}] * 12,
                None,
                5,
                {"channel": "1"},
            )

        body = {
            "combinedRecognizedPhrases": self.pick(
                *[self.some(make_phrase, 2, 7)] * 8, [], None, "x"
            ),
            "details": self.pick("bad", 5),
        }
        return self.pick(
            *[json.dumps(body)] * 7,
            self.pick(*self.DAMAGED, str(body), json.dumps(body)[:-1] + ",}"),
        )

    def landed(self):
        batch = self.pick(*self.batches)
        file_name = self.audio_id() + self.pick(".wav", ".wav", ".WAV.bak", "")
        folder = self.pick(
            batch,
            batch,
            f"inbox/{batch}",
            f"{batch}/v1.2",
            f"{batch[:28]}{self.batches[0]}",
            batch.upper(),
            "short",
        )
        metadata = {"account_name": self.account_name(), "modified_at": self.time()}
        prompt_folder = self.pick(
            "agent_prompts_source",
            "Agent_prompts_source",
            "customer_prompts_source",
            "agent_prompts_archive",
        )
        return self.pick(
            landed(
                f"{folder}/{file_name}{self.pick('.json', '.json', '.json.tmp', '.JSON')}",
                self.transcript(),
                **metadata,
            ),
            recording(
                self.pick("", "", "12/") + file_name,
                self.pick(WAV, WAV, WAV[:43], b"", None),
                **metadata,
            ),
            landed(
                f"{prompt_folder}/{self.pick('', 'sub/')}{self.random.randrange(30)}.txt",
                self.pick(*[self.prompt_text()] * 9, None),
                "prompts",
                **metadata,
            ),
        )

    def script(self):
        batch_id = self.pick(*self.batches).replace("-", "")
        return script(
            self.pick(self.script_id(), f"s{self.random.randrange(40)}"),
            account_id=self.account_id(),
            account_name=self.account_name(),
            batch_id=self.pick(batch_id, batch_id, batch_id.upper(), None, "xyz"),
            audio_id=self.audio_id(),
            agent_text=self.pick(*[self.text()] * 6, None),
            customer_text=self.pick(*[self.text()] * 6, None),
            is_error=self.random.random() < 0.1,
            details=self.pick(None, "NA", "bad"),
            is_unauthenticated=self.flag(),
            is_redacted=self.random.random() < 0.3,
            is_audio_archived=self.pick(True, False),
            is_transcript_archived=self.pick(True, False),
            created_at=self.time(),
            period=self.period(),
        )

    def call(self):
        return call(
            self.script_id(),
            account_id=self.account_id(),
            agent_text=self.text(),
            customer_text=self.text(),
            is_agent_redacted=self.random.random() < 0.9,
            is_unauthenticated=self.flag(),
            is_evaluated=self.pick(True, False, False, None),
            created_at=self.time(),
            redacted_at=self.time(),
            period=self.period(),
        )

    def verdict(self):
        return verdict(
            self.script_id(),
            self.tag(),
            self.pick(*self.STATUSES),
            verdict_id=f"{self.random.getrandbits(64):x}",
            account_id=self.account_id(),
            scenario_id=self.pick(1, 2, 3, 4, None),
            prompt_id=self.random.randrange(5),
            verification_type=self.side(),
            tag_id=self.random.randrange(12),
            summary=self.pick("", "Fine.", self.text()),
            is_enabled=self.random.random() < 0.8,
            created_at=self.time(),
            updated_at=self.time(),
            period=self.period(),
        )

    def response(self):
        def make_prompt_id():
            return self.pick(
                *["1", "2", "3", '"1"', "''", '"02"'] * 5,
                "null",
                "1.0",
                '"-1"',
                "-1",
                "true",
                '" 1"',
                "9" * 20,
            )

        prompt_ids = (
            "{"
            + self.written(
                [
                    ("agent_prompts_id", make_prompt_id()),
                    ("customer_prompts_id", make_prompt_id()),
                ]
            )
            + "}"
        )
        return response(
            f"{self.random.getrandbits(64):x}",
            account_name=self.account_name(),
            script_id=self.pick(self.script_id(), "s1"),
            prompt_ids_json=self.pick(*[prompt_ids] * 15, self.pick(*self.DAMAGED)),
            payload=self.pick(*[self.payload()] * 9, self.pick(*self.DAMAGED)),
            received_at=self.time(),
        )

    def outcome(self):
        return {
            "item_id": self.pick(*self.batches[:2], "s1"),
            "account_name": self.account_name(),
            "logged_at": self.time(),
            "component_name": self.pick("Archive", "archive", "Transcript", " Audio"),
            "file_name": self.pick("a", "b", ""),
            "status": self.pick("Succeeded", "Failed", "Failed", "succeeded"),
            "details": self.pick(None, "", "It's 12 S", "its 7 s"),
        }

    def upload(self, row_no):
        def make_boolean_cell():
            return self.pick(
                "true", " Y ", "0", "F", "", " ", None, "no", "yes", "maybe"
            )

        return {
            "upload_file": self.pick("a.csv", "b.csv"),
            "row_no": row_no,
            "account_id": self.pick(self.account_id(), None),
            "scenario_id": self.pick(
                "1",
                " 20 ",
                "007",
                "3",
                "4",
                "5",
                "-1",
                "1.0",
                "1\n",
                "٣",
                "9" * 20,
                None,
            ),
            "tag": self.pick(
                self.tag(), *[f" New{self.random.randrange(9)}"] * 5, " ", None
            ),
            "question": self.pick("Name/ID…v1.2.", None),
            "criteria": self.text(),
            "is_unauth_tag": make_boolean_cell(),
            "is_enabled": make_boolean_cell(),
            "created_at": self.pick(
                *["2024-02-29", " 2023-09-24 02:50:00 ", "", None] * 2,
                "2023-02-29",
                "2024-01-01 25:00:00",
                "2024-1-1",
            ),
        }

    def account(self, account_id, name):
        def make_stage_entry():
            parameters = {
                "entities": self.pick("PERSON,URL", "NUMBER, URL", "", 5),
                "allow_list": self.pick("Ana,12", "", None),
                "model": self.pick("m", 5),
                "threshold": self.pick("12", "0", 12, "many", "1234567890", "12\n"),
            }
            return {
                "component_name": self.pick(
                    "PII transcript", "Promptsresults table insert"
                ),
                "is_enabled": self.flag(),
                "parameter_json": self.pick(
                    *[json.dumps(parameters)] * 4, str(parameters), None
                ),
                "timeout_seconds": self.pick(5, None),
                "num_workers": self.pick(2, 0, None),
            }

        return {
            "account_id": account_id,
            "account_name": name,
            "settings": self.pick(*[self.some(make_stage_entry, 2, 5)] * 5, None),
        }

    def all(self):
        account_names = {
            "A": "Acme",
            "B": "acme",
            "C": "B_C D",
            "S": "standardCallAudit",
            "N": None,
        }
        return {
            "accounts": [self.account(*pair) for pair in account_names.items()],
            "pii_terms": self.table(
                lambda: {
                    "term": self.pick(*self.TERMS),
                    "entity_type": self.pick("PERSON", "NRP"),
                },
                40,
            ),
            "evaluation_tags": self.table(
                lambda: {
                    "tag_id": self.random.randrange(9),
                    "tag": self.tag().lower().replace("stray", "A "),
                    "is_standard": self.flag(),
                },
                30,
            ),
            "scenarios": self.table(
                lambda: make_scenario(
                    self.pick(1, 2, 3, None),
                    self.tag(),
                    account_id=self.pick(*[self.account_id()] * 9, None),
                    verification_type=self.pick(*[self.side()] * 9, None),
                    is_unauth_tag=self.flag(),
                    is_enabled=self.flag(),
                    category=self.pick("b", "B", "", None),
                    criticality=self.pick(" CRITICAL", "Non-Critical", None),
                    question=self.pick(None, "", self.text()),
                ),
                90,
            ),
            "prompts": self.table(
                lambda: make_prompt(
                    self.random.randrange(4),
                    account_id=self.account_id(),
                    verification_type=self.pick(*[self.side()] * 9, None),
                    prompt_text=self.prompt_text(),
                    is_enabled=self.pick(True, True, False, None),
                ),
                30,
            ),
            "landing_files": self.table(
                self.landed, 600, alike=("account_name", "container", "path")
            ),
            "scripts": self.table(self.script, 120),
            "redacted_calls": self.table(self.call, 70),
            "verdicts": [self.verdict() for _ in range(1450)],
            "model_responses": self.table(self.response, 200),
            "step_outcomes": self.table(self.outcome, 600),
            "rubric_uploads": [self.upload(row_no) for row_no in range(200)],
        }
