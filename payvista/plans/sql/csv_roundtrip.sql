-- history as read back from its CSV copy
SELECT * FROM history_txns
