"""Load measurement XML files (3GPP TS 32.435) into wide counter tables and audit the load.

A file contains *groups* (``measInfo``). Each group lists its counter ids once and contains *objects*
(``measValue``). Each object is a cell or a neighbour relation with one value per listed id.
"""
