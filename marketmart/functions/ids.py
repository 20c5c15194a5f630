"""Compact binary encoding of ids to reduce shuffle size.

Marketplace ids are mostly hex strings, which shuffle compression can't shrink. Binary encoding halves their size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def pack_id(column_name: str) -> Column:
    """Encode an id as binary without collisions. A trailing tag byte distinguishes lowercase hex from other strings."""
    is_hex = f"lower(hex(unhex({column_name}))) = {column_name}"
    return expr(
        f"if({is_hex}, concat(unhex({column_name}), X'00'), concat(binary({column_name}), X'01'))"
    )


def unpack_id(column_name: str) -> Column:
    """Decode an id encoded by ``pack_id``."""
    payload = f"substring({column_name}, 1, length({column_name}) - 1)"
    return expr(
        f"if(substring({column_name}, -1) = X'00', lower(hex({payload})), string({payload}))"
    )
