"""What a new event contract changes, and which landed lines it would turn invalid or valid.

Each path of a contract, '$' for the whole document and '$.user.id' for a declared member, has
rules of its own: the keywords type, enum and required. A line breaks a path when it has a value
there, null included, that fails these rules. It is valid when it is JSON and breaks no path.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions.jsonvalues import enable_last_duplicate_key_wins, filter_computed, json_type, with_json_value
from tradepulse.operators.validation import (
    SCHEMA_TYPES, SUPPORTED_KEYWORDS, UnsupportedContractError, load_contract, unsupported_keywords, variant_path,
)
from tradepulse.sources import tables
from tradepulse.workspace import run_folder

OLD_CONTRACT, NEW_CONTRACT = "web_event/1-0-0", "web_event/2-0-0"
COMPARED_KEYWORDS = (*SUPPORTED_KEYWORDS, "enum", "required")


@dataclass(frozen=True)
class Rules:
    """What a path demands of its value; None where it demands nothing. `enum` holds JSON texts."""

    types: frozenset[str] | None = None
    enum: frozenset[str] | None = None
    required: frozenset[str] = frozenset()


def _plain(value: object) -> object:
    """A JSON value in which equal numbers are written alike: 1.0 is 1."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, list):
        return [_plain(x) for x in value]
    return {k: _plain(x) for k, x in value.items()} if isinstance(value, dict) else value


def _rules(schema: dict | bool) -> Rules:
    if isinstance(schema, bool):
        return Rules() if schema else Rules(types=frozenset())
    types = schema.get("type")
    if types is not None:
        types = frozenset([types] if isinstance(types, str) else types)
        types -= {"integer"} if "number" in types else set()
    enum = schema.get("enum")
    if enum is not None:
        enum = frozenset(json.dumps(_plain(x), sort_keys=True) for x in enum)
    return Rules(types, enum, frozenset(schema.get("required", ())))


def contract_rules(schema_json: str) -> dict[tuple[str, ...], Rules]:
    """The rules of every path that a contract declares, by the names along it; () is the root.
    Refuses a contract with other constraints than these rules."""
    schema = json.loads(schema_json)
    bad = unsupported_keywords(schema, COMPARED_KEYWORDS)
    if bad:
        raise UnsupportedContractError(f"contract uses unsupported keywords: {', '.join(bad)}")
    found, left = {}, [((), schema)]
    while left:
        names, node = left.pop()
        found[names] = _rules(node)
        if isinstance(node, dict):
            left.extend(((*names, name), sub) for name, sub in (node.get("properties") or {}).items())
    return found


def _equals(value: Column, found: Column, text: str) -> Column:
    """Whether a VARIANT of JSON type `found` equals the JSON value that `text` spells."""
    wanted = json.loads(text)
    if wanted is None:
        return found == "null"
    if isinstance(wanted, str):
        return (found == "string") & (F.try_variant_get(value, "$", "string") == F.lit(wanted))
    if isinstance(wanted, bool):
        return (found == "boolean") & (F.try_variant_get(value, "$", "boolean") == F.lit(wanted))
    if isinstance(wanted, (int, float)):
        return (found == "number") & (F.try_variant_get(value, "$", "double") == F.lit(float(wanted)))
    return F.to_json(value) == F.to_json(F.parse_json(F.lit(text)))


def _breaks(value: Column, rules: Rules) -> Column:
    """True when there is a value and it fails the rules; never null."""
    found, fails = json_type(value), F.lit(False)
    if rules.types is not None:
        accepted = sorted({j for t in rules.types for j in SCHEMA_TYPES.get(t, ())} - {"integer"})
        fits = found.isin(*accepted) if accepted else F.lit(False)
        if "integer" in rules.types:
            number = F.try_variant_get(value, "$", "double")
            whole = (found == "number") & (number == F.rint(number))
            fits = whole if accepted == [] else whole | fits
        fails |= ~fits
    if rules.enum is not None:
        listed = F.lit(False)
        for text in sorted(rules.enum):
            listed |= F.coalesce(_equals(value, found, text), F.lit(False))
        fails |= ~listed
    for name in sorted(rules.required):
        fails |= (found == "object") & F.try_variant_get(value, variant_path((name,)), "variant").isNull()
    return F.coalesce(value.isNotNull() & fails, F.lit(False))


def changed_verdicts(spark: SparkSession, lines: DataFrame, old_json: str, new_json: str) -> DataFrame:
    """Lines that are valid under exactly one of two contracts: source_file, line_no, verdict
    ('newly_invalid' or 'newly_valid') and broken_paths, those they break under the other one."""
    enable_last_duplicate_key_wins(spark)
    parsed = with_json_value(lines.select("source_file", "line_no", "line"), F.col("line"))

    def broken(contract: str) -> Column:
        checks = [
            F.when(_breaks(F.try_variant_get(F.col("_value"), variant_path(names), "variant"), rules), F.lit(path_text(names)))
            for names, rules in contract_rules(contract).items() if rules != Rules()
        ]
        return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")

    judged = parsed.select(
        "source_file", "line_no", F.col("_value").isNotNull().alias("is_json"), broken(old_json).alias("old"), broken(new_json).alias("new")
    )
    changes = filter_computed(judged, F.col("is_json") & ((F.size("old") == 0) != (F.size("new") == 0)))
    verdict = F.when(F.size("old") == 0, "newly_invalid").otherwise("newly_valid")
    return changes.select("source_file", "line_no", verdict.alias("verdict"), F.concat("old", "new").alias("broken_paths"))


def path_text(names: tuple[str, ...]) -> str:
    """'$.user.id' for the names ('user', 'id')."""
    return ".".join(("$", *names))


def contract_change_report(
    spark: SparkSession, lines: DataFrame, contracts: DataFrame, folder: str, old_id: str = OLD_CONTRACT, new_id: str = NEW_CONTRACT
) -> DataFrame:
    """One row per path whose rules differ between two contracts.

    `change` is 'added' or 'removed' for a path that only the new or the old contract declares, else
    'changed'. newly_invalid counts the lines that are valid under the old contract and break the new
    one at this path, newly_valid the reverse; a line can count at several paths. The lines whose
    verdict changes are written to `folder`, and the counts are taken from there.
    """
    old_json, new_json = load_contract(contracts, old_id), load_contract(contracts, new_id)
    old, new = contract_rules(old_json), contract_rules(new_json)
    changes = [
        (path_text(names), "added" if names not in old else "removed" if names not in new else "changed")
        for names in sorted(old.keys() | new.keys()) if old.get(names) != new.get(names)
    ]
    changed_verdicts(spark, lines, old_json, new_json).write.mode("overwrite").parquet(folder)
    broken = spark.read.parquet(folder).select("verdict", F.explode("broken_paths").alias("path"))
    counts = broken.groupBy("path").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in ("newly_invalid", "newly_valid")))
    paths = spark.createDataFrame(changes, "path string, change string")
    return paths.join(counts, "path", "left").na.fill(0, ["newly_invalid", "newly_valid"])


def contract_change_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What contract web_event/2-0-0 changes for the landed lines against web_event/1-0-0."""
    return contract_change_report(
        spark, tables.event_lines(spark, tables_dir), tables.event_contracts(spark, tables_dir), run_folder(spark, "contract_changes")
    )
