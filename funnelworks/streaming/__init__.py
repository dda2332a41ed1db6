"""Tables maintained incrementally from the streaming logs.

Log rows can arrive weeks late and must still be processed, so no job here sets a watermark, which would drop them.
Instead, each micro-batch updates the stored rows for the leads, hours or events it contains.
"""
