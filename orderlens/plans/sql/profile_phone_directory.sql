-- One row per listed phone number with the owner's names.
SELECT firstName, lastName, CAST(pos - 1 AS INTEGER) AS position, ph.type AS type, ph.number AS number
FROM (SELECT firstName, lastName, unnest(phoneNumbers) AS ph, generate_subscripts(phoneNumbers, 1) AS pos
      FROM profiles WHERE len(phoneNumbers) > 0)
