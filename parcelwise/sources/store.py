"""An append/replace store of reporting tables with all-or-nothing commits.

Parquet folders cannot be updated in place, and overwriting a folder that the same
plan reads destroys it. So every write goes to a fresh folder, and a table only
changes when a numbered commit file naming its folders appears. A commit can
change several tables at once, which is how the cost refresh publishes four
tables together. A run that stops part-way leaves at most unreferenced folders,
which readers never see. A commit file is written under a draft name and renamed
without overwriting, so it is complete when it appears and two writers cannot both
claim one version; the design assumes one writer per warehouse.

Layout under ``root``::

    _commits/00000000000000000007.json   state after commit 7
    <table>/<uuid>/part-*.parquet        data folders
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


@dataclass
class Staged:
    """A data folder written for ``table`` but not yet committed."""

    table: str
    folder: str
    schema_json: str
    # "append", "evolve", "replace", "swap" (replace only the folders in ``replaces``), or "keep" (publish nothing)
    mode: str
    metrics: dict = field(default_factory=dict)
    replaces: list[str] = field(default_factory=list)
    stats: dict = field(default_factory=dict)


class Warehouse:
    """A folder of reporting tables; see the module docstring for the commit protocol."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._charset = jvm.java.nio.charset.StandardCharsets.UTF_8

    # ---- commit log -------------------------------------------------------------------
    def _commit_path(self, version: int):
        return self._Path(f"{self.root}/{COMMITS}/{version:020d}.json")

    def version(self) -> int:
        """Latest committed version; 0 for a new warehouse."""
        folder = self._Path(f"{self.root}/{COMMITS}")
        if not self._fs.exists(folder):
            return 0
        versions = [int(s.getPath().getName()[:-5]) for s in self._fs.listStatus(folder)
                    if s.getPath().getName().endswith(".json")]
        return max(versions, default=0)

    def state(self, version: int | None = None) -> dict:
        """The committed state: ``{"tables": {name: {...}}, "meta": {...}}``."""
        version = self.version() if version is None else version
        if version == 0:
            return {"version": 0, "tables": {}, "meta": {}}
        stream = self._fs.open(self._commit_path(version))
        try:
            raw = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, self._charset)
        finally:
            stream.close()
        state = json.loads(raw)
        state["version"] = version
        return state

    def _write_commit(self, version: int, state: dict) -> None:
        path = self._commit_path(version)
        body = json.dumps({k: v for k, v in state.items() if k != "version"}, sort_keys=True)
        draft = self._Path(f"{self.root}/{COMMITS}/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        self._publish(draft, path)

    def _publish(self, draft, path) -> None:
        """Give a complete file its final name; fails if another writer claimed the version."""
        sc = self.spark.sparkContext
        hadoop_fs = sc._jvm.org.apache.hadoop.fs
        context = hadoop_fs.FileContext.getFileContext(self._fs.getUri(), sc._jsc.hadoopConfiguration())
        no_overwrite = sc._gateway.new_array(getattr(hadoop_fs, "Options$Rename"), 0)
        context.rename(self._fs.makeQualified(draft), self._fs.makeQualified(path), no_overwrite)

    # ---- reads ------------------------------------------------------------------------
    def has(self, table: str) -> bool:
        return table in self.state()["tables"]

    def read(self, table: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The committed rows of ``table``; an absent table reads as empty with ``schema``."""
        entry = self.state()["tables"].get(table)
        if entry is None:
            if schema is None:
                raise KeyError(f"table {table} has no committed data and no schema was given")
            if isinstance(schema, str):
                schema = T.StructType.fromDDL(schema)
            return self.spark.createDataFrame([], schema)
        return self.read_folders(table, entry["folders"])

    # ---- writes -----------------------------------------------------------------------
    def stage(self, table: str, df: DataFrame, mode: str = "append", observe: dict | None = None,
              sort_within: list[str] | None = None, drop: list[str] | None = None,
              keep: Column | None = None) -> Staged:
        """Write ``df`` to a fresh folder of ``table`` without publishing it.

        ``observe`` maps metric names to aggregate columns computed during the same
        write (no second pass); the values land in ``Staged.metrics``. "evolve" appends rows
        whose columns or types may differ: the table gets all columns, in types wide enough for
        both, and stored files stay as they are. Rows that ``keep``
        rejects and columns in ``drop`` can feed the metrics but are not stored.
        """
        if mode not in ("append", "evolve", "replace", "swap"):
            raise ValueError(mode)
        rel = f"{table}/{uuid.uuid4().hex}"
        obs = None
        if observe:
            obs = Observation(f"{table}_{uuid.uuid4().hex[:8]}")
            df = df.observe(obs, *[c.alias(n) for n, c in observe.items()])
        if keep is not None:
            df = df.where(keep)
        if drop:
            df = df.drop(*drop)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        df.write.mode("errorifexists").parquet(f"{self.root}/{rel}")
        metrics = dict(obs.get) if obs is not None else {}
        return Staged(table, rel, df.schema.json(), mode, metrics)

    def commit(self, staged: list[Staged], meta: dict | None = None) -> int:
        """Publish staged folders (and run metadata) as one new version."""
        state = self.state()
        tables = dict(state["tables"])
        for s in staged:
            if s.mode == "keep":
                continue
            prior = tables.get(s.table)
            if prior is not None and s.mode == "append" and _columns(prior["schema"]) != _columns(s.schema_json):
                raise ValueError(f"rows appended to {s.table} must have its columns and types")
            schema, schemas = s.schema_json, dict((prior or {}).get("schemas", {}))
            if prior is None or s.mode == "replace":
                folders, stats = [], {}
            else:
                if s.mode == "evolve" and _columns(prior["schema"]) != _columns(s.schema_json):
                    schema = self._common_schema(prior["schema"], s.schema_json)
                    schemas = {f: prior["schema"] for f in prior["folders"]} | schemas | {s.folder: s.schema_json}
                folders = [f for f in prior["folders"] if f not in s.replaces]
                stats = {f: v for f, v in prior.get("stats", {}).items() if f in folders}
            if s.stats:
                stats[s.folder] = s.stats
            folders.append(s.folder)
            tables[s.table] = {"schema": schema, "folders": folders, "stats": stats,
                               "schemas": {f: schemas[f] for f in folders if f in schemas}}
        new_meta = dict(state["meta"])
        if meta:
            new_meta.update(meta)
        version = state["version"] + 1
        self._write_commit(version, {"tables": tables, "meta": new_meta})
        return version

    def folders(self, table: str) -> list[tuple[str, dict]]:
        """The committed folders of ``table`` with the statistics recorded when each was written."""
        entry = self.state()["tables"].get(table)
        if entry is None:
            return []
        stats = entry.get("stats", {})
        return [(f, stats.get(f, {})) for f in entry["folders"]]

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """Only the given committed folders of ``table``, with the table's columns and types."""
        entry = self.state()["tables"][table]
        stored, by_schema = _struct(entry["schema"]), {}
        for folder in folders:
            by_schema.setdefault(entry.get("schemas", {}).get(folder, entry["schema"]), []).append(folder)
        rows = None
        for schema, alike in by_schema.items():
            part = self.spark.read.schema(_struct(schema)).parquet(*[f"{self.root}/{f}" for f in alike])
            if schema != entry["schema"]:
                part = part.select([(F.col(f.name) if f.name in part.columns else F.lit(None)).cast(f.dataType)
                                    .alias(f.name) for f in stored])
            rows = part if rows is None else rows.unionByName(part)
        return self.spark.createDataFrame([], stored) if rows is None else rows

    def _common_schema(self, first: str, second: str) -> str:
        """All columns of two schemas, each with a type that holds the values of both; text holds anything."""
        fields = [{f.name: f for f in _struct(schema)} for schema in (first, second)]
        empty = []
        for own, other in (fields, fields[::-1]):
            text = [n for n in own if n in other and isinstance(other[n].dataType, T.StringType)]
            df = self.spark.createDataFrame([], T.StructType(list(own.values())))
            empty.append(df.withColumns({name: F.col(name).cast("string") for name in text}))
        return empty[0].unionByName(empty[1], allowMissingColumns=True).schema.json()

    def append(self, table: str, df: DataFrame, observe: dict | None = None) -> Staged:
        s = self.stage(table, df, "append", observe)
        self.commit([s])
        return s

    def replace(self, table: str, df: DataFrame, observe: dict | None = None) -> Staged:
        s = self.stage(table, df, "replace", observe)
        self.commit([s])
        return s

    def meta(self) -> dict:
        return self.state()["meta"]

    def set_meta(self, **values) -> int:
        return self.commit([], values)


def _struct(schema_json: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(schema_json))


def _columns(schema_json: str) -> dict[str, str]:
    """Column types by name; order and nullability do not matter to readers."""
    return {f.name: f.dataType.simpleString() for f in _struct(schema_json)}
