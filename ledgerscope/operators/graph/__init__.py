"""Weekly graph operators over edge tables ``period, src, dst``.

Every operator keys its joins and aggregates by ``period`` as well as the vertex, so one plan serves all
weeks and no week is ever gathered into a single task or onto the driver.
"""
