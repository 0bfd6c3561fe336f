-- Distinct street labels ('type name', nulls as '', ';' made ',') with their tokens (salted_tokens).
SELECT t.v AS rua, t.token AS rua_hash FROM salted_tokens t
