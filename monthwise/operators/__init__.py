"""DataFrame -> DataFrame operators over canonical panel columns
(``key``, ``date``, ``y``, ``seasonal``, ``hist_range``)."""
