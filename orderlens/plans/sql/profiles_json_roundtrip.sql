-- Profiles unchanged after a JSON Lines round trip, nested nulls included.
SELECT firstName, lastName, isAlive, age, address, phoneNumbers, image FROM profiles
