-- Street tokens of the texts in relation token_input(v): first 20 characters of Base64 of
-- PBKDF2-HMAC-SHA1 (UTF-8 password, UTF-16LE salt given as hex, 4 iterations, 16 bytes),
-- with the four iterations unrolled over SHA-1 (RFC 8018, RFC 2104).
WITH k AS (
  SELECT v, unhex(rpad(CASE WHEN octet_length(encode(v)) > 64 THEN sha1(v)
                            ELSE hex(encode(v)) END, 128, '0'))::BIT AS kb
  FROM token_input
),
p AS (SELECT v, xor(kb, unhex(repeat('36', 64))::BIT)::BLOB AS i,
                xor(kb, unhex(repeat('5c', 64))::BIT)::BLOB AS o FROM k),
a AS (SELECT *, unhex(sha1(o || unhex(sha1(i || unhex('__SALT_HEX__' || '00000001'))))) AS u1 FROM p),
b AS (SELECT *, unhex(sha1(o || unhex(sha1(i || u1)))) AS u2 FROM a),
c AS (SELECT *, unhex(sha1(o || unhex(sha1(i || u2)))) AS u3 FROM b),
d AS (SELECT *, unhex(sha1(o || unhex(sha1(i || u3)))) AS u4 FROM c)
SELECT v, left(to_base64(xor(xor(u1::BIT, u2::BIT), xor(u3::BIT, u4::BIT))::BLOB), 20) AS token
FROM d
