"""DuckDB SQL reference queries for the name and ticket parsing jobs."""

_AFTER_COMMA = """
CASE WHEN contains(full_name, ',') THEN substr(full_name, instr(full_name, ',') + 1) END"""

TITLE = f"""
CASE WHEN contains({_AFTER_COMMA}, '.')
     THEN nullif(trim(split_part({_AFTER_COMMA}, '.', 1), ' '), '') END"""

TOKEN_COUNTS = """
SELECT passenger_id,
       len(string_split(ticket, '/'))::INT AS ticket_pieces,
       len(string_split(full_name, ','))::INT AS name_pieces
FROM passengers
"""

MALFORMED_NAMES = """
SELECT passenger_id, full_name, len(string_split(full_name, ','))::INT AS n_pieces
FROM passengers
WHERE len(string_split(full_name, ',')) <> 2
"""

TICKET_TOKENS = """
SELECT passenger_id, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece
FROM (SELECT passenger_id, string_split(ticket, '/') AS pieces FROM passengers)
"""

NAME_PARTS = f"""
SELECT passenger_id,
       CASE WHEN rest IS NOT NULL THEN nullif(trim(split_part(full_name, ',', 1), ' '), '') END
         AS family_name,
       {TITLE} AS title,
       nullif(trim(substr(rest, instr(rest, '.') + 1), ' '), '') AS given_names
FROM (SELECT *, {_AFTER_COMMA} AS rest FROM passengers)
"""
