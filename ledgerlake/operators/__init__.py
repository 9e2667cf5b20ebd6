"""DataFrame -> DataFrame operators over the ledger and its dimensions."""
