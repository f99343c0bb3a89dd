"""Labels derived from a dataset name.

Dataset names follow ``/PrimaryDataset/AcquisitionEra-ProcessingEra/DataTier``.
A name conforms when it matches ``DATASET_NAME_PATTERN`` as a whole: the
acquisition era is the middle segment up to its first hyphen (and may not
contain ``^``), the processing era the rest of that segment and the data tier
the last segment.  A name that does not match, or an empty part, gives the
string label ``'null'``; a NULL name gives NULL, so the two kinds of missing
stay apart.

The parts are computed with one ``split`` on ``/`` and plain string functions
rather than by running the pattern once per part: the result is the same (the
pattern's groups are exactly the slash-separated segments), at a fraction of
the cost per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schema import MISSING_LABEL

# Groups: 1 primary dataset, 2 acquisition era, 3 processing era, 4 data tier.
# The era may not contain '/', '^' or '-'.
DATASET_NAME_PATTERN = r"^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$"


def _col(name: Column | str) -> Column:
    return F.col(name) if isinstance(name, str) else name


# The pattern's groups 2-4 from one split on '/': the name must have exactly four
# segments with an empty first one, and a hyphen in the middle segment whose
# prefix (the era) holds no '^'.  Written as one SQL expression over {n}.
_PARTS_SQL = """
CASE WHEN size(split({n}, '/', -1)) = 4 AND get(split({n}, '/', -1), 0) = ''
      AND instr(get(split({n}, '/', -1), 2), '-') > 0
      AND instr(substring_index(get(split({n}, '/', -1), 2), '-', 1), '^') = 0
 THEN named_struct(
   'era', substring_index(get(split({n}, '/', -1), 2), '-', 1),
   'processing', substring(get(split({n}, '/', -1), 2), instr(get(split({n}, '/', -1), 2), '-') + 1),
   'tier', get(split({n}, '/', -1), 3))
 ELSE named_struct('era', '', 'processing', '', 'tier', '')
END
"""


def name_parts(name: str = "dataset_name") -> Column:
    """Struct (era, processing, tier) of the pattern's groups 2-4; all '' when the name does not match.

    ``name`` is a column name; the split is shared by every part.
    """
    return F.expr(_PARTS_SQL.format(n=f"`{name}`"))


def label(part: Column, name: Column | str) -> Column:
    """The label of one part: the part, ``'null'`` when it is empty, NULL for a NULL name.

    ``part`` should be a column reference (e.g. a field of a materialised
    :func:`name_parts` column), since it is read twice.
    """
    return F.when(part != "", part).when(_col(name).isNotNull(), F.lit(MISSING_LABEL))



def acquisition_era(name: str = "dataset_name") -> Column:
    return label(name_parts(name)["era"], name)


def processing_era(name: str = "dataset_name") -> Column:
    return label(name_parts(name)["processing"], name)


def data_tier(name: str = "dataset_name") -> Column:
    return label(name_parts(name)["tier"], name)


def name_conforms(name: str = "dataset_name") -> Column:
    """True when the name matches the pattern with a non-empty era and tier; NULL for a NULL name."""
    parts = name_parts(name)
    return F.when(_col(name).isNotNull(), (parts["era"] != "") & (parts["tier"] != ""))
