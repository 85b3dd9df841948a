"""Java regex fragments for XML syntax. Quantifiers are possessive so that long payloads don't overflow the stack."""

SPACE = r"[ \t\r\n]*+"
QUOTED = r""""[^"]*+"|'[^']*+'"""
CDATA = r"<!\[CDATA\[(?>.*?\]\]>)"
COMMENT_OR_INSTRUCTION = r"<!--(?>.*?--)>|<\?(?>.*?\?>)"
DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[[^\]]*+\]\s*+)?+>"
REST_OF_TAG = rf"""(?:[^<>/"']++|{QUOTED})*+"""
OUTSIDE_ROOT = rf"{SPACE}(?:(?:{COMMENT_OR_INSTRUCTION}){SPACE})*+"
