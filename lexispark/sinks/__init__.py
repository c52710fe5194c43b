"""Writing lexicon tables and published outputs."""

from lexispark.sinks.editions import current_edition, edition_folder, make_current, publish_edition, write_outputs
from lexispark.sinks.publish import (
    lexicon_csv_rows,
    materials_datasets,
    materials_section_counts,
    read_lexicon_csv,
    write_lexicon_csv,
    write_markdown_guide,
    write_materials_json,
)
from lexispark.sinks.tables import output_folder, save_table, stored_rows

__all__ = [
    "current_edition",
    "edition_folder",
    "lexicon_csv_rows",
    "make_current",
    "materials_datasets",
    "materials_section_counts",
    "output_folder",
    "publish_edition",
    "read_lexicon_csv",
    "save_table",
    "stored_rows",
    "write_lexicon_csv",
    "write_markdown_guide",
    "write_materials_json",
    "write_outputs",
]
