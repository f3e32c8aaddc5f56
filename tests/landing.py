"""Test helper that sets up a landing directory of raw files for the daily load."""

from stormcell.plans.measurements.load import LoadSettings, load_folder
from tests.odd_tables import CELL_IDS, RELATION_IDS, schema_text

TODAY, YESTERDAY = "2015-07-03", "2015-07-02"
NOON = f"{TODAY} 12:00:00"


class Landing:
    def __init__(self, root):
        self.root = root
        self.output = root / "output"
        (root / "input").mkdir(parents=True)
        self.configure("HSPA", ["C1", "C2"])

    def configure(self, table, counters, also_allowed=()):
        """Map group 1 to ``table`` and write the schema and allow list for ``counters``."""
        id_columns, string_columns = (
            (CELL_IDS, []) if table == "HSPA" else (RELATION_IDS, ["source_file"])
        )
        (self.root / "schema.avsc").write_text(
            schema_text(id_columns, counters, string_columns)
        )
        (self.root / "groups.csv").write_text(f"1,{table}\n")
        (self.root / "counters.csv").write_text(
            "".join(f"{table}|{name},0\n" for name in (*counters, *also_allowed))
        )

    def add(self, name, content):
        path = self.root / "input" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())

    def load(self, spark, table="HSPA", previous_day=YESTERDAY, **options):
        output_dirs = f"{self.output}/current", f"{self.output}/previous"
        return load_folder(
            spark,
            LoadSettings(
                table,
                TODAY,
                previous_day,
                *output_dirs,
                report_dir=f"{self.root}/report",
                **options,
            ),
            input_dir=f"{self.root}/input",
            schema_file=f"{self.root}/schema.avsc",
            group_lookup_file=f"{self.root}/groups.csv",
            allow_list_file=f"{self.root}/counters.csv",
        )

    def stored(self, spark, role="current"):
        return spark.read.parquet(f"{self.output}/{role}")

    def report(self, spark, name):
        return spark.read.parquet(f"{self.root}/report/{name}")
