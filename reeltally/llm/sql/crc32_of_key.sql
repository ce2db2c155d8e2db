-- An expression: the CRC-32 of the UTF-8 bytes of `hash_key`, bit by bit.
-- 3988292384 is the standard polynomial in reflected form, 0xEDB88320.
xor(4294967295, list_reduce(
    flatten([
        [(octet >> place) & 1 FOR place IN range(8)]
        FOR octet IN [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(hash_key), '..')]
    ]),
    lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384),
    4294967295
))
