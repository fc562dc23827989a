"""Table operators (``DataFrame -> DataFrame``). None collects rows to the driver."""
