"""Generic DataFrame operators with no account or accessory business logic."""
