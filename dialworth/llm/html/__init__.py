"""The main text of web pages.

``tree`` parses a page, ``furniture`` and ``density`` select from it, and ``extract`` is the job.
"""
