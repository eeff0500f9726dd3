"""Tables that are updated incrementally as extract files arrive in a landing folder.

Late data is never dropped, so there are no watermarks. State is kept in the tables themselves, since a state store
would grow without bound. Each table records its last committed batch ID, which makes replays idempotent.
"""
