SELECT unnest(string_split(
    'and or the an to for in of on with at by from is are as be you we our their they job jobs role vacancy hiring '
    || 'required requirement manager officer associate executive assistant senior junior', ' ')) AS word
